"""Writers: repair backups, insert-if-absent loads, CSV export, SQL databases."""
