"""DataFrame -> DataFrame operators for the bronze, silver and gold layers."""
