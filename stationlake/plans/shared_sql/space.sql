(' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))
