"""The daily report: its four tables, their history, and their export."""
