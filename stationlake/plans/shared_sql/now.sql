TIMESTAMP '2024-01-31 00:00:00'
