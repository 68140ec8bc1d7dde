"""I/O for typed tables, landed JSON documents, CSV files and the game API."""
