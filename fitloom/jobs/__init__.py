"""End-to-end jobs that read raw input and write predictions, rejected rows and a report."""
