"""Jobs for CSV files uploaded by teams, where each file has its own header and date format."""
