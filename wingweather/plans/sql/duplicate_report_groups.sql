-- uses: valid_reports
WITH RECURSIVE named AS (
    SELECT index_nr, airport_id, raw_incidented_at,
           if(reg IN ('', 'NA', 'N/A', 'NULL', 'UNK'), NULL, reg) AS reg,
           if(opid IN ('', 'NA', 'N/A', 'NULL', 'UNK'), NULL, opid) AS opid,
           if(flt IN ('', 'NA', 'N/A', 'NULL', 'UNK'), NULL, flt) AS flt
    FROM valid_reports
), matches AS MATERIALIZED (
    SELECT DISTINCT a.index_nr, b.index_nr AS other
    FROM named a
    JOIN named b ON b.airport_id = a.airport_id
    WHERE abs(date_sub('second', a.raw_incidented_at, b.raw_incidented_at)) <= 1800
      AND (a.reg = b.reg OR (a.opid = b.opid AND a.flt = b.flt))
), reachable AS (
    SELECT DISTINCT index_nr, index_nr AS other FROM named
    UNION
    SELECT r.index_nr, m.other FROM reachable r JOIN matches m ON m.index_nr = r.other
)
SELECT index_nr, min(other) AS group_nr, count(*) AS group_size
FROM reachable
GROUP BY index_nr
