"""Generic DataFrame operators with no logic specific to logs, ratings or challenges."""
