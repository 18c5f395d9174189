"""Read stored responses, parse them into raw rows, and read and replace tables."""
