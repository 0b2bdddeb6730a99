"""Named queries over a folder of tables, one subpackage per area of work.

Each is a function of a session and the tables. Those that depend on the clock take ``now``, by
default the present, and those that write take ``output``, by default a new folder inside the shared
folder. Beside most queries lies a ``.sql`` file that states the same result plainly, for DuckDB;
tests compare the two.
"""
