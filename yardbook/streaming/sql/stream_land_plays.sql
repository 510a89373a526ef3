-- Each message of the play feed once.
SELECT DISTINCT * FROM plays
