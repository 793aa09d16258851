"""Reports on typed events: statuses, orders, revenue, products and customers."""
