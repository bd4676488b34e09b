-- The visit log exists, so starting the store leaves it unchanged.
SELECT id, message, created_at FROM visits
