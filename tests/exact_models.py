"""In-memory reference implementations of the models and their baselines."""

import numpy as np


def kernel_matrix(kernel, left, right, gamma, coef0, degree):
    dot_products = left @ right.T
    if kernel == "rbf":
        return np.exp(
            -gamma
            * (
                (left**2).sum(axis=1)[:, None]
                + (right**2).sum(axis=1)
                - 2 * dot_products
            )
        )
    return (
        dot_products if kernel == "linear" else (gamma * dot_products + coef0) ** degree
    )


def dual_svr(params, x_train, y_train, x_test, tolerance=0.01):
    """Solve the SVR dual with sequential minimal optimisation (SMO) and return predictions for `x_test`."""
    kernel_params = (params.gamma, params.coef0, params.degree)
    gram = kernel_matrix(params.kernel, x_train, x_train, *kernel_params)
    c = params.c
    epsilon = params.epsilon
    beta = np.zeros(len(x_train))
    residuals = y_train.astype(float)
    diagonal = gram.diagonal().copy()
    while True:
        gain_up = np.where(
            beta < c, residuals - np.where(beta >= 0, epsilon, -epsilon), -np.inf
        )
        cost_down = np.where(
            beta > -c, residuals - np.where(beta > 0, epsilon, -epsilon), np.inf
        )
        i_up = gain_up.argmax()
        if gain_up[i_up] - cost_down.min() < tolerance:
            intercept = (gain_up[i_up] + cost_down.min()) / 2
            return (
                kernel_matrix(params.kernel, x_test, x_train, *kernel_params) @ beta
                + intercept
            )
        curvature = np.maximum(diagonal[i_up] + diagonal - 2 * gram[i_up], 1e-12)
        slope = gain_up[i_up] - cost_down
        i_down = (np.maximum(slope, 0) ** 2 / curvature).argmax()
        max_step = min(
            (c if beta[i_up] >= 0 else 0) - beta[i_up],
            beta[i_down] + (0 if beta[i_down] > 0 else c),
        )
        step = min(slope[i_down] / curvature[i_down], max_step)
        beta[[i_up, i_down]] = np.round(beta[[i_up, i_down]] + [step, -step], 14)
        residuals -= step * (gram[i_up] - gram[i_down])


def least_squares(x_train, y_train, x_test):
    def add_intercept(matrix):
        return np.column_stack([matrix, np.ones(len(matrix))])

    return add_intercept(x_test) @ np.linalg.lstsq(add_intercept(x_train), y_train)[0]


def predict_nearest_centroid(x_train, y_train, x_test):
    classes = np.unique(y_train)
    scale = np.where(x_train.std(axis=0) > 0, x_train.std(axis=0), 1)
    sq_distances = [
        (((x_test - x_train[y_train == label].mean(axis=0)) / scale) ** 2).sum(axis=1)
        for label in classes
    ]
    return classes[np.argmin(sq_distances, axis=0)]


def macro_f1(y_true, y_pred):
    def f1(label):
        return (
            2
            * ((y_true == label) & (y_pred == label)).sum()
            / ((y_true == label).sum() + (y_pred == label).sum())
        )

    return np.mean([f1(label) for label in np.union1d(y_true, y_pred)])


def _candidate_splits(x_train, indices):
    for feature in range(x_train.shape[1]):
        for threshold in np.unique(x_train[indices, feature])[:-1]:
            yield indices[x_train[indices, feature] <= threshold], indices[
                x_train[indices, feature] > threshold
            ]


def best_first_leaves(x_train, y_train, max_leaves, max_depth, min_leaf_size):
    """Grow a best-first entropy tree with exhaustive split search and return the row indices of each leaf."""

    def weighted_entropy(indices):
        counts = np.unique(y_train[indices], return_counts=True)[1]
        return -(counts * np.log2(counts / len(indices))).sum()

    leaves = [(np.arange(len(x_train)), 0)]
    while len(leaves) < max_leaves:
        splits = [
            (
                weighted_entropy(indices)
                - weighted_entropy(left)
                - weighted_entropy(right),
                leaf_index,
                left,
                right,
            )
            for leaf_index, (indices, depth) in enumerate(leaves)
            if depth < max_depth and weighted_entropy(indices) > 0
            for left, right in _candidate_splits(x_train, indices)
            if min(len(left), len(right)) >= min_leaf_size
        ]
        if not splits:
            break
        _, leaf_index, left, right = max(splits, key=lambda split: split[0])
        depth = leaves.pop(leaf_index)[1] + 1
        leaves += [(left, depth), (right, depth)]
    return [indices for indices, _ in leaves]


def boosted_classes(params, x_train, y_train):
    """Fit second-order gradient boosting with exhaustive split search and predict each training row's class."""
    classes = np.unique(y_train)
    scores = np.zeros((len(x_train), len(classes)))

    def grow_tree(indices, depth, class_index, gradient, hessian):
        def score_node(node_indices):
            return gradient[node_indices].sum() ** 2 / (
                hessian[node_indices].sum() + params.l2_penalty
            )

        splits = [
            (score_node(left) + score_node(right) - score_node(indices), left, right)
            for left, right in (
                _candidate_splits(x_train, indices) if depth < params.max_depth else ()
            )
            if min(hessian[left].sum(), hessian[right].sum()) >= params.min_child_weight
        ]
        gain, *children = max(splits, key=lambda split: split[0], default=(-1,))
        if gain >= params.min_gain:
            for child in children:
                grow_tree(child, depth + 1, class_index, gradient, hessian)
        else:
            scores[indices, class_index] -= (
                params.learning_rate
                * gradient[indices].sum()
                / (hessian[indices].sum() + params.l2_penalty)
            )

    for _ in range(params.n_estimators):
        probs = np.exp(scores) / np.exp(scores).sum(axis=1, keepdims=True)
        for class_index, prob in enumerate(probs.T):
            grow_tree(
                np.arange(len(x_train)),
                0,
                class_index,
                prob - (y_train == classes[class_index]),
                2 * prob * (1 - prob),
            )
    return classes[scores.argmax(axis=1)]
