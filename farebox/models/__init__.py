"""MLlib pipelines for the fare, duration and pickup-zone models, and their scoring."""
