-- `texts` with `doc`, the payload if it is a JSON object.
objects AS (
    SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS doc
    FROM texts
)
