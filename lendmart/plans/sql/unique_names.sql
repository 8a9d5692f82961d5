-- Reads wanted_names (owner, position, name) and gives each owner's repeats the first free suffix, left to right.
WITH RECURSIVE given AS (
    SELECT owner, position, [name] AS taken FROM wanted_names WHERE position = 1
    UNION ALL
    SELECT w.owner, w.position,
           list_append(taken, [
               candidate FOR candidate IN list_prepend(name, [name || '_' || n FOR n IN range(2, w.position + 2)])
               IF NOT list_contains(taken, candidate)
           ][1])
    FROM given JOIN wanted_names w ON w.owner = given.owner AND w.position = given.position + 1
)
SELECT owner, position, taken[-1] AS name FROM given
