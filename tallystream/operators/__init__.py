"""DataFrame -> DataFrame operators of the order-totals job."""
