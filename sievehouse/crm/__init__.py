"""Domain logic for a charity CRM: validation rules, cleaning steps, fixes and financial reports."""
