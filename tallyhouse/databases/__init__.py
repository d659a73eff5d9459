"""Reading from and publishing to relational databases over JDBC."""
