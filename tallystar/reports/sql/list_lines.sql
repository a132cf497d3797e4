SELECT * EXCLUDE (rowguid, modified_date, amount), amount AS line_total, rowguid, modified_date
FROM lines
