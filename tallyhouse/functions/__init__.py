"""Column expressions shared by all jobs: text, money, dates, addresses and log positions."""
