"""Jobs that keep the warehouse tables up to date.

Each job writes its tables first and saves its cursor last. Retries are therefore idempotent:
rerunning a job that was interrupted at any point produces the same tables.
"""
