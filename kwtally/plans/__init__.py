"""End-to-end reports and jobs over a tables folder, each beside its plain-SQL statement."""
