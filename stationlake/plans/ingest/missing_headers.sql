WITH {{listed}}, {{registered}}
SELECT station, listed_type AS file_type FROM listed WHERE listed_type IS NOT NULL
EXCEPT SELECT station, file_type FROM registered
