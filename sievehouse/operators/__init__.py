"""Stateless DataFrame transformations that are independent of any specific CRM object."""
