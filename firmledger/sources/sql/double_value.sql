-- An expression: the finite number that "spelling" stands for, or null.
CASE
    WHEN regexp_full_match(spelling, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(try_cast(spelling AS DOUBLE))
    THEN if(try_cast(spelling AS DOUBLE) = 0, 0, try_cast(spelling AS DOUBLE))
END
