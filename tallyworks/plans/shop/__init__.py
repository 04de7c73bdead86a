"""Jobs for staff records and staff shop purchases."""
