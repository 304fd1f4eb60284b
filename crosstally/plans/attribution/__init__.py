"""Deal attribution based on ad click ids, traffic tags and visitor paths."""
