SELECT *, DATE '2025-07-10' AS input_data_date FROM ${valid_empl}
