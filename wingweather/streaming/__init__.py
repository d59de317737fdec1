"""Structured Streaming versions of the jobs, reading from file sources.

Each function takes streams from `inbox` and a warehouse, and returns an unstarted writer. The
caller sets the trigger or passes the writer to `progress.run_available_now`. Checkpoints are
stored in the warehouse, and replaying a micro-batch after a crash is idempotent.

Reports can arrive years late and observations months late, so by default late data is never dropped
and state never expires. Stateful jobs accept a `max_delay` to trade that for bounded state.
"""
