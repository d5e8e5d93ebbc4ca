SELECT eventType, id, searchId, productId, recordedAt, userId
FROM typed WHERE eventType IN ('ProductView', 'ProductClick', 'ProductAddtoCart', 'ProductPurchase')
