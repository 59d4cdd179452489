"""Models for delays, fares, no-shows, demand and passenger segmentation, all trained on Spark."""
