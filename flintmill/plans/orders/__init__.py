"""Jobs for orders, line items, customers, products and suppliers."""
