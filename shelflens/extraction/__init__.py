"""Extract records from stored HTML pages using declarative specs."""
