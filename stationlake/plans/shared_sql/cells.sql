-- The cells of line_text, empty ones null.
list_transform(
    regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
    lambda raw: nullif(
        if(raw LIKE '"%', replace(regexp_extract(raw, '^"((?:[^"]|"")*)', 1), '""', '"'), raw), ''))
