"""Ad platform stats: site mapping and restatements."""
