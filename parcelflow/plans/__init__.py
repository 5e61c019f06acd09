"""The jobs of the daily batch, from raw feeds to reports."""
