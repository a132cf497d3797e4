SELECT change_type, sum(sub_total) AS sub_total, sum(tax_amt) AS tax_amt, sum(freight) AS freight
FROM header_changes
GROUP BY ALL
