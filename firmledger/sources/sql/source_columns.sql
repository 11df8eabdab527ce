-- The declared columns of each source, and those among them that may be null.
FROM (
    VALUES
        (
            'smb',
            [
                'tin', 'reg_number', 'category', 'org_name', 'org_short_name',
                'activity_code_main', 'region', 'area', 'settlement', 'settlement_type', 'oktmo',
                'lat', 'lon', 'address_raw', 'start_date', 'end_date'
            ],
            [
                'reg_number', 'org_short_name', 'area', 'settlement', 'settlement_type', 'oktmo',
                'lat', 'lon'
            ]
        ),
        ('revexp', ['tin', 'year', 'revenue', 'expenditure'], []),
        ('empl', ['tin', 'year', 'employees_count'], ['employees_count'])
) AS sources (source_name, declared, optional)
