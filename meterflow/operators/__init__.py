"""DataFrame-to-DataFrame operators over the metering tables."""
