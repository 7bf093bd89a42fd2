"""Read-only reports and audits. Each takes an input directory or a job's target directory."""
