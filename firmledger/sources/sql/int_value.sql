-- An expression: the 32-bit integer that "spelling" stands for, or null.
CASE WHEN regexp_full_match(spelling, ' *[+-]?[0-9]+ *') THEN try_cast(spelling AS INT) END
