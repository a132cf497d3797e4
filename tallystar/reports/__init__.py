"""Reports on sales, fulfilment, customers and baskets."""
