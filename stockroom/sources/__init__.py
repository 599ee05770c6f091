"""Reading and writing: bronze tables, CSV folders, landing lines, table store."""
