"""Readers that turn files and topic messages into report DataFrames."""
