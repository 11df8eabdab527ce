-- An expression: the day that "spelling" stands for, or null.
CASE
    WHEN regexp_full_match(spelling, ' *[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} *')
        AND trim(spelling) NOT LIKE '0000%'
    THEN try_cast(trim(spelling) AS DATE)
END
