"""Jobs that repair the warehouse with late-arriving changes, order headers or dimension members."""
