"""Read-only reports on the topic, the medallion layers and the dimension tables."""
