-- The lines of each reissued statement's highest revision, each once.
SELECT DISTINCT * EXCLUDE (received_at)
FROM reissued_lines
QUALIFY revision = max(revision) OVER (PARTITION BY source_file)
