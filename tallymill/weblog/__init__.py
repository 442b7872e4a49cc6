"""Traffic, host and video reports over web server access logs."""
