"""ML on sales data: basket analysis, segmentation, recommendations, demand and cancellations."""
