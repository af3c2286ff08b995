"""Data sources and sinks: APIs, the stage, the warehouse and exports."""
