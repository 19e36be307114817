"""Views, reports, audits and loads composed from the functions and operators."""
