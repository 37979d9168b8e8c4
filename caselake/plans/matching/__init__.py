"""Record matching: duplicate people, duplicate contacts and related workers."""
