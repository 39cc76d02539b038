-- Current versions of the entity dimension.
SELECT * FROM entity_dim WHERE is_current
