"""Domain-agnostic DataFrame operators that Spark lacks, parameterised by column name."""
