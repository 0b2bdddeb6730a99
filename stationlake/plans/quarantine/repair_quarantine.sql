{{repaired_lines}}
