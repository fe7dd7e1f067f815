"""Reading and writing tables: raw landed tables, resume folders, CSV exports."""
