-- An expression: geo_sk for the seven location columns.
list_transform(
    [sha1(unhex(repeat('9', 32)) || encode(array_to_string(
        list_transform(
            [region, area, settlement, settlement_type, oktmo] || list_transform(
                [lat::VARCHAR, lon::VARCHAR],
                lambda number: regexp_replace(number::DECIMAL(38, 25)::VARCHAR, '\.?0*$', '')
            ),
            lambda part: coalesce(part, '__null__')
        ),
        ''
    )))],
    lambda digest: ${uuid_from_digest}
)[1]
