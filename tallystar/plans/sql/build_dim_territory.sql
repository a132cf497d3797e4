SELECT territory_id, territory_name, region FROM sales_territory
