"""The parse job and its steps, which build the monthly panel from saved files and manually entered rows."""
