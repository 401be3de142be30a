SELECT * FROM ticks
UNION ALL BY NAME
SELECT * FROM ticks_legacy
