"""Assign sensor readings to buckets using a policy that control messages can switch."""
