-- The instant that the queries report on by default.
TIMESTAMPTZ '2026-01-15 17:00:00+00'
