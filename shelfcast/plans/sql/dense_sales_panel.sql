WITH $panel
SELECT * FROM panel
