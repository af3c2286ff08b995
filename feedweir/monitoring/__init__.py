"""Pipeline monitoring reports for polls, loads, sync runs and table integrity."""
