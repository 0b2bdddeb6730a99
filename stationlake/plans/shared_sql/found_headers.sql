found_headers AS (
    SELECT file_id, list_transform(
        arg_min(cells, line_no), lambda cell: coalesce(trim(cell, {{space}}), '')) AS found
    FROM (SELECT *, {{cells}} AS cells FROM logger_lines WHERE line_no <= 10)
    WHERE len(cells) > 5 AND len(list_filter(cells, lambda c: contains(c, 'TIMESTAMP'))) > 0
    GROUP BY file_id)
