SELECT *
FROM {{focus_filter}}
